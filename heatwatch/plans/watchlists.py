"""Jobs that evaluate every saved watchlist in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.operators import watchlists as ops
from heatwatch.operators.latest import latest_per_location
from heatwatch.operators.pages import PAGE_COLUMNS, PAGE_PARTS, dashboard_pages
from heatwatch.plans.dashboard import LATEST_CTE, _EXPECTED_SQL, _RAMP_SQL, _RATIO_SQL
from heatwatch.plans.tables import read_table
from heatwatch.session import job_dir
from heatwatch.sources.versions import publish, read_current

_SELECTION_CTE = """
names AS (
  SELECT DISTINCT watchlist_id, name
  FROM (SELECT watchlist_id, unnest(provinces) AS name FROM watchlists)
  WHERE name IS NOT NULL),
sel AS (
  SELECT n.watchlist_id, l.* FROM names n JOIN latest l ON n.name = l.province)
"""


def _inputs(spark: SparkSession, data_dir: str):
    history = read_table(spark, data_dir, "history")
    return latest_per_location(history), read_table(spark, data_dir, "watchlists")


def selected_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    latest, watchlists = _inputs(spark, data_dir)
    return ops.select_latest(latest, watchlists)


SELECTED_LATEST_SQL = f"WITH {LATEST_CTE}, {_SELECTION_CTE} SELECT * FROM sel"


def watchlist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    latest, watchlists = _inputs(spark, data_dir)
    return ops.watchlist_kpis(latest, watchlists)


WATCHLIST_KPIS_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE},
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY watchlist_id ORDER BY temperature DESC NULLS LAST,
                       "timestamp" DESC NULLS LAST, id DESC) AS hot_rank,
    row_number() OVER (PARTITION BY watchlist_id ORDER BY temperature ASC NULLS LAST,
                       "timestamp" DESC NULLS LAST, id DESC) AS cool_rank
  FROM sel)
SELECT watchlist_id, count(*) AS active,
  max(CASE WHEN hot_rank = 1 AND temperature IS NOT NULL THEN province END) AS hottest_province,
  max(temperature) AS hottest_temperature,
  max(CASE WHEN cool_rank = 1 AND temperature IS NOT NULL THEN province END) AS coolest_province,
  min(temperature) AS coolest_temperature,
  trunc(avg(humidity))::INTEGER AS avg_humidity,
  count(*) FILTER (WHERE temperature >= 38) AS alerts
FROM ranked GROUP BY watchlist_id
"""


def watchlist_alerts(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    latest, watchlists = _inputs(spark, data_dir)
    return ops.watchlist_alerts(latest, watchlists, threshold)


WATCHLIST_ALERTS_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE}
SELECT watchlist_id, province, temperature, "timestamp" FROM sel WHERE temperature >= 38
"""


def watchlist_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # The latest view has one row for each province, a missing one included; counts need no more of it.
    provinces = read_table(spark, data_dir, "history").select("province").distinct()
    return ops.watchlist_node_counts(provinces, read_table(spark, data_dir, "watchlists"),
                                     read_table(spark, data_dir, "locations"))


WATCHLIST_NODE_COUNTS_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE}
SELECT w.watchlist_id, (SELECT count(*) FROM latest) AS total,
  (SELECT count(*) FROM names n WHERE n.watchlist_id = w.watchlist_id) AS selected,
  (SELECT count(*) FROM sel s WHERE s.watchlist_id = w.watchlist_id) AS active,
  {_EXPECTED_SQL} AS expected
FROM watchlists w
"""


def watchlist_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "history")
    return ops.watchlist_unknown_names(history, read_table(spark, data_dir, "watchlists"))


WATCHLIST_UNKNOWN_NAMES_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE}
SELECT watchlist_id, name FROM names
WHERE name NOT IN (SELECT province FROM history WHERE province IS NOT NULL)
"""


def watchlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    latest, watchlists = _inputs(spark, data_dir)
    return ops.watchlist_ranking(latest, watchlists)


WATCHLIST_RANKING_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE}
SELECT watchlist_id,
  row_number() OVER (PARTITION BY watchlist_id
                     ORDER BY temperature DESC NULLS LAST, province ASC NULLS LAST) AS position,
  province, temperature
FROM sel
"""


def publish_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the whole dashboard page of every watchlist, and that of all provinces.

    All pages come from one latest view, stored as ``pages``. Its parts become the tables ``alerts``, ``ranking``,
    ``map_points`` and ``details``. With the same ``out_dir``, the next refresh replaces them and shows new history.
    """
    root = (out_dir or job_dir(spark, "dashboards")).rstrip("/")
    found = dashboard_pages(*_inputs(spark, data_dir)).select(*PAGE_COLUMNS)
    publish(found, f"{root}/pages")
    pages = read_current(spark, f"{root}/pages", found.schema)
    for name, (shown, columns) in PAGE_PARTS.items():
        publish(pages.where(shown).select(*columns), f"{root}/{name}")
    return pages


PUBLISH_DASHBOARDS_SQL = f"""
WITH {LATEST_CTE}, {_SELECTION_CTE},
pages AS (SELECT CAST(NULL AS BIGINT) AS watchlist_id, * FROM latest UNION ALL SELECT * FROM sel),
t AS (SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature) FROM pages),
b AS (SELECT *, {_RATIO_SQL} AS r, min(temperature) OVER (PARTITION BY watchlist_id) AS low,
             max(temperature) OVER (PARTITION BY watchlist_id) AS high FROM t)
SELECT * EXCLUDE (r, low, high),
  row_number() OVER (PARTITION BY watchlist_id ORDER BY temperature DESC NULLS LAST, province NULLS LAST) AS rank,
  coalesce(temperature >= 38, false) AS alert, temperature * 1500.0 AS elevation, {_RAMP_SQL} AS color,
  CASE WHEN temperature IS NULL THEN NULL WHEN high = low THEN 0.0 ELSE (temperature - low) / (high - low) END AS rel
FROM b
"""
