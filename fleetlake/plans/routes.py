"""Queries on route names and punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import punctuality
from fleetlake.feeds import routes
from fleetlake.jobs import landing
from fleetlake.plans.feeds import ANSWERS_CTE
from fleetlake.sources.tables import read_table
from fleetlake.workspace import generate_workspace_path


def land_route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest successful route list API response and return its entries."""
    root = generate_workspace_path(spark, "routes")
    landing.land_route_list(read_table(spark, data_dir, "route_polls"), root)
    return landing.read_route_lookup(spark, root)


ROUTE_LOOKUP_SQL = f"""
WITH polls AS (FROM route_polls), {ANSWERS_CTE}, newest AS (
    FROM answers WHERE http_status < 400 AND doc IS NOT NULL
    ORDER BY run_ts DESC, poll_id DESC LIMIT 1
), listed AS (
    SELECT poll_id, unnest(routes) AS entry, generate_subscripts(routes, 1) AS place FROM newest
)
SELECT (place - 1)::INT AS entry_index, entry ->> 'rt' AS route, entry ->> 'rtnm' AS route_name,
       entry ->> 'rtclr' AS route_colour, error_message
FROM newest LEFT JOIN listed USING (poll_id)
"""


def route_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of route names, which the overwritten lookup does not retain."""
    return routes.build_route_name_history(read_table(spark, data_dir, "route_polls"))


ROUTE_NAME_HISTORY_SQL = f"""
WITH polls AS (FROM route_polls), {ANSWERS_CTE}, loads AS (
    SELECT run_ts, arg_max(routes, poll_id) AS routes,
           row_number() OVER (ORDER BY run_ts) AS load_number,
           lead(run_ts) OVER (ORDER BY run_ts) AS next_ts
    FROM answers WHERE http_status < 400 AND len(routes) > 0 GROUP BY run_ts
), listed AS (
    SELECT *, unnest(routes) AS entry, generate_subscripts(routes, 1) AS place FROM loads
), named AS (
    SELECT run_ts, next_ts, load_number, entry ->> 'rt' AS route, entry ->> 'rtnm' AS route_name
    FROM listed WHERE route IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, route ORDER BY place) = 1
), periods AS (
    SELECT *, load_number - row_number() OVER (PARTITION BY route, route_name ORDER BY run_ts) AS id
    FROM named
)
SELECT route, min(run_ts) AS valid_from, last(next_ts ORDER BY run_ts) AS valid_to, route_name
FROM periods GROUP BY route, route_name, id
"""


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report line for each route with a dispatcher-reported delay over ten minutes."""
    return routes.late_routes(read_table(spark, data_dir, "route_delays"))


LATE_ROUTES_SQL = """
SELECT report_id, entry.key AS route, try_cast(entry.value AS BIGINT) AS delay_minutes,
       format('Route: {}, Delay: {} minutes', route, delay_minutes) AS report_line
FROM route_delays, json_each(if(json_valid(delays), delays, '{}')) AS entry
WHERE delay_minutes > 10
"""


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily service and punctuality metrics per route, labelled with its current name."""
    names = routes.current_route_names(read_table(spark, data_dir, "route_polls"))
    return punctuality.build_route_scorecard(
        read_table(spark, data_dir, "vehicle_positions"), names
    )


ROUTE_SCORECARD_SQL = f"""
SELECT route, event_timestamp::DATE AS service_date, route_name, count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicles, avg(is_delayed::INT) AS delayed_share
FROM (SELECT DISTINCT * FROM vehicle_positions WHERE event_timestamp IS NOT NULL)
LEFT JOIN (
    SELECT route, first(route_name ORDER BY entry_index) AS route_name
    FROM ({ROUTE_LOOKUP_SQL}) GROUP BY route
) USING (route)
GROUP BY ALL
"""


def route_rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's hourly delay rate, three-hour rolling rate and rate 24 hours earlier."""
    return punctuality.rolling_delay_rate(
        read_table(spark, data_dir, "vehicle_positions")
    )


ROLLING_DELAY_RATE_SQL = """
WITH hourly AS (
    SELECT route, date_trunc('hour', event_timestamp) AS event_hour, count(*) AS reports,
           count(*) FILTER (is_delayed) AS delayed
    FROM (SELECT DISTINCT * FROM vehicle_positions)
    WHERE route IS NOT NULL AND event_timestamp IS NOT NULL AND is_delayed IS NOT NULL
    GROUP BY ALL
)
SELECT route, event_hour, reports, delayed / reports AS delayed_share,
       (SELECT sum(delayed) / sum(reports) FROM hourly WHERE route = this.route
        AND event_hour BETWEEN this.event_hour - INTERVAL 2 HOUR AND this.event_hour
       ) AS rolling_share,
       (SELECT delayed / reports FROM hourly WHERE route = this.route
        AND event_hour = this.event_hour - INTERVAL 24 HOUR) AS previous_day_share
FROM hourly AS this
"""


def worst_vehicles_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently delayed vehicles per route and day."""
    return punctuality.rank_most_delayed_vehicles(
        read_table(spark, data_dir, "vehicle_positions")
    )


WORST_VEHICLES_SQL = """
SELECT route, service_date, row_number() OVER (
           PARTITION BY route, service_date ORDER BY delayed_reports DESC, vehicle_id
       )::INT AS place, vehicle_id, delayed_reports
FROM (
    SELECT route, event_timestamp::DATE AS service_date, vehicle_id,
           count(DISTINCT event_timestamp) AS delayed_reports
    FROM vehicle_positions
    WHERE is_delayed AND route IS NOT NULL AND vehicle_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
"""
