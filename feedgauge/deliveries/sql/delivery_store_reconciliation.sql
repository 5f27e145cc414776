WITH sent AS (
    SELECT DISTINCT ON (data_path, asset_class, place, identifiant, date_cotation) *
    FROM quote_lines
    WHERE is_valid AND asset_class IS NOT NULL AND place IS NOT NULL AND identifiant IS NOT NULL
        AND date_cotation IS NOT NULL
    ORDER BY file_ctime DESC, file_id DESC, line_no DESC
)
SELECT data_path, asset_class, place AS exchange_code, identifiant AS instrument_id,
    date_cotation AS quote_date, file_id, line_no, count(q.shard_year) AS n_stored,
    CASE WHEN count(has_day) = 0 THEN 'day_missing'
        WHEN count(q.shard_year) = 0 THEN 'quote_missing'
        WHEN count(coalesce(s.cours_cloture_trade, s.cours_cloture_bid, s.cours_cloture_ask,
            s.reference_nav)) = 0 THEN 'unpriced'
        WHEN bool_or((s.cours_cloture_trade IS NULL OR s.cours_cloture_trade = q.cours_cloture_trade)
            AND (s.cours_cloture_bid IS NULL OR s.cours_cloture_bid = q.cours_cloture_bid)
            AND (s.cours_cloture_ask IS NULL OR s.cours_cloture_ask = q.cours_cloture_ask)
            AND (s.reference_nav IS NULL OR s.reference_nav = q.reference_nav)) THEN 'matched'
        ELSE 'differs' END AS status
FROM sent s
LEFT JOIN quotes q USING (asset_class, place, identifiant, date_cotation)
LEFT JOIN (SELECT DISTINCT asset_class, place, date_cotation, true AS has_day FROM quotes)
    USING (asset_class, place, date_cotation)
GROUP BY ALL
