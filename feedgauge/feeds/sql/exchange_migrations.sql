SELECT *, n_moved / n_leavers AS share FROM exchange_moves
