"""Column names shared by all jobs.

A *series* is one country's values for one indicator, and a *cell* is one year of a series. A *panel* has at
most one row per cell, so series length is bounded by the number of years. Raw extracts have no such guarantee.
"""

ID_COLUMNS = ["country_name", "country_code", "indicator_name", "indicator_code"]
INDICATOR_KEY = ["indicator_code"]
INDICATOR_YEAR_KEY = ["indicator_code", "year"]
SERIES_KEY = ["country_name", "indicator_code"]
OBSERVATION_KEY = ["country_name", "indicator_code", "year"]

# Maps source file headers to panel column names.
SOURCE_HEADERS = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
    "Year": "year",
    "Value": "value",
}
ID_HEADERS = [header for header, name in SOURCE_HEADERS.items() if name in ID_COLUMNS]

# Years that appear as columns in the published wide format.
PUBLISHED_YEARS = range(1970, 2016)

# Columns of the published ranking. Downstream consumers depend on these names.
FIRST_YEAR = "ano_inicial"
LAST_YEAR = "ano_final"
FIRST_VALUE = "valor_inicial"
LAST_VALUE = "valor_final"
ABSOLUTE_GROWTH = "crescimento_absoluto"
PERCENT_GROWTH = "crescimento_percentual"
LABEL = "indicador_amigavel"
GROWTH_RANK = "ranking_crescimento"
RANKING_MEASURES = [FIRST_VALUE, LAST_VALUE, ABSOLUTE_GROWTH, PERCENT_GROWTH]
RANKING_COLUMNS = [
    *SERIES_KEY,
    FIRST_YEAR,
    LAST_YEAR,
    *RANKING_MEASURES,
    LABEL,
    GROWTH_RANK,
]

# Sort key added by the CSV reader to record the original row order of the input files.
INPUT_ORDER = "_input_order"
