"""Default regions for the daily equity report, used when a store has no ``report_regions`` table."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.schemas import TABLES, to_ddl
from feedgauge.sources.local import create_local_dataframe

# English country names by region, spelled as in the countries table. North America is not mapped.
COUNTRIES_BY_REGION = {
    "eu": (
        "Austria",
        "Belgium",
        "Bosnia and Herzegovina",
        "Bulgaria",
        "Croatia",
        "Cyprus",
        "Czech Republic",
        "Denmark",
        "Estonia",
        "Finland",
        "France",
        "Germany",
        "Greece",
        "Hungary",
        "Iceland",
        "Ireland",
        "Italy",
        "Latvia",
        "Lithuania",
        "Luxembourg",
        "Macedonia",
        "Malta",
        "Netherlands",
        "Norway",
        "Poland",
        "Portugal",
        "Romania",
        "Russian Federation",
        "Serbia",
        "Slovakia",
        "Slovenia",
        "Spain",
        "Sweden",
        "Switzerland",
        "Turkey",
        "Ukraine",
        "United Kingdom",
    ),
    "as": (
        "Australia",
        "Bahrain",
        "Bangladesh",
        "China",
        "Hong Kong",
        "India",
        "Indonesia",
        "Israel",
        "Japan",
        "Jordan",
        "Kazakhstan",
        "Kuwait",
        "Laos",
        "Lebanon",
        "Malaysia",
        "Nepal",
        "New Zealand",
        "Oman",
        "Pakistan",
        "Philippines",
        "Qatar",
        "Saudi Arabia",
        "Singapore",
        "South Korea",
        "Sri Lanka",
        "Taiwan Province of China",
        "Thailand",
        "United Arab Emirates",
        "Viet Nam",
    ),
    "am": (
        "Argentina",
        "Barbados",
        "Brazil",
        "Cayman Islands",
        "Chile",
        "Colombia",
        "Ecuador",
        "El Salvador",
        "Jamaica",
        "Mexico",
        "Panama",
        "Peru",
        "Trinidad and Tobago",
        "Uruguay",
        "Venezuela",
    ),
    "af": (
        "Botswana",
        "Egypt",
        "Ghana",
        "Ivory Coast",
        "Kenya",
        "Malawi",
        "Mauritius",
        "Morocco",
        "Namibia",
        "Nigeria",
        "South Africa",
        "Tanzania, United Republic of",
        "Tunisia",
        "Uganda",
        "Zambia",
        "Zimbabwe",
    ),
}
REGIONS = tuple(COUNTRIES_BY_REGION)


def default_regions(spark: SparkSession) -> DataFrame:
    """Return the default ``(region, country)`` lookup table."""
    rows = [
        (region, country)
        for region in REGIONS
        for country in COUNTRIES_BY_REGION[region]
    ]
    return create_local_dataframe(spark, rows, to_ddl(TABLES["report_regions"]))
