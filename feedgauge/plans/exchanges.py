"""Exchange attributes from the lookup tables. Lookup keys are not assumed to be unique."""

from pyspark.sql import DataFrame

from feedgauge.functions.sql import all_present


def get_exchange_domiciles(exchanges: DataFrame) -> DataFrame:
    """Each distinct ``(exchange_code, domicile)``."""
    valid_exchanges = exchanges.where(all_present("code_place_vdf", "domicile"))
    return valid_exchanges.selectExpr(
        "code_place_vdf AS exchange_code", "domicile"
    ).distinct()


def get_exchange_countries(exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct ``(exchange_code, country)``, whether or not the exchange has a name."""
    return (
        _join_countries(exchanges, countries)
        .select("exchange_code", "country")
        .distinct()
    )


def get_exchange_labels(exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct, complete ``(country, exchange_code, exchange_name)``: a row of a report."""
    named_exchanges = _join_countries(exchanges, countries).where(
        "exchange_name IS NOT NULL"
    )
    return named_exchanges.select(
        "country", "exchange_code", "exchange_name"
    ).distinct()


def _join_countries(exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    country_names = countries.selectExpr(
        "code_vdf_num_pays AS domicile", "libelle_code_vdf_num_pays_en AS country"
    )
    exchange_details = exchanges.selectExpr(
        "code_place_vdf AS exchange_code", "domicile", "nom_long AS exchange_name"
    )
    return exchange_details.join(country_names, "domicile").where(
        all_present("exchange_code", "country")
    )
