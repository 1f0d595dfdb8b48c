"""Each weather query against the SQL statement of what it returns, on whole test tables."""

import os

import pytest

from rainledger.plans import weather as W
from sql_compare import compare

CASES = [
    (W.decode_observation_messages, W.DECODED_MESSAGES_SQL),
    (W.filter_precipitation, W.PRECIPITATION_MESSAGES_SQL),
    (W.filter_unflagged, W.UNFLAGGED_MESSAGES_SQL),
    (W.derive_year_country, W.MESSAGE_YEAR_COUNTRY_SQL),
    (W.parse_station_lines, W.PARSED_STATIONS_SQL),
    (W.batch_station_year_rollup, W.STATION_YEAR_FINAL_SQL),
    (W.batch_country_year_rollup, W.COUNTRY_YEAR_FINAL_SQL),
    (W.elevation_precipitation_profile, W.ELEVATION_PROFILE_SQL),
    (W.yearly_precipitation_trend, W.YEARLY_TREND_SQL),
    (W.country_precipitation_series, W.COUNTRY_SERIES_SQL),
    (W.unmatched_station_observations, W.UNMATCHED_STATIONS_SQL),
    (W.message_quality_summary, W.MESSAGE_QUALITY_SQL),
    (W.station_relocations, W.STATION_RELOCATIONS_SQL),
    (W.resent_messages, W.RESENT_MESSAGES_SQL),
    (W.deduplicated_station_year_rollup, W.DEDUPLICATED_STATION_YEAR_SQL),
    (W.rollup_reconciliation, W.ROLLUP_RECONCILIATION_SQL),
    (W.station_year_observation_days, W.OBSERVATION_DAYS_SQL),
    (W.select_country, W.SELECTED_COUNTRY_SQL),
    (W.neighbour_station_check, W.NEIGHBOUR_STATIONS_SQL),
    (W.late_observation_report, W.LATE_OBSERVATIONS_SQL),
    (W.monthly_rollup_revisions, W.MONTHLY_REVISIONS_SQL),
    (W.precipitation_anomaly_series, W.ANOMALY_SERIES_SQL),
    (W.daily_archive, W.DAILY_ARCHIVE_SQL),
    (W.precipitation_extremes, W.PRECIPITATION_EXTREMES_SQL),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, which, query, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    only_query, only_sql = compare(query(spark, base), base, sql)
    assert not only_query and not only_sql, (list(only_query.items())[:5], list(only_sql.items())[:5])
