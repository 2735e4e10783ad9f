"""DuckDB SQL equivalents of the ``cartlake.plans.geo`` reports on stored IP lookups."""

from cartlake.plans import sql_terms as t

_EVENTS = f"try_cast(sum({t.integer('l.event_count')}) AS BIGINT) AS event_count"

GEO_STATUS_SUMMARY = f"SELECT geo_status, count(*) AS ip_count, {_EVENTS} FROM raw_ip_locations l GROUP BY 1"

TOP_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY event_count DESC NULLS LAST, country_name NULLS FIRST) AS country_rank, *
FROM (SELECT country_name, {_EVENTS} FROM raw_ip_locations l WHERE geo_status = 'FOUND' GROUP BY 1)
QUALIFY country_rank <= 15
"""

RECONCILE_IP_COUNTS = t.with_ctes(
    """
    SELECT CASE WHEN s.ip IS NULL THEN 'not_looked_up' WHEN e.ip IS NULL THEN 'no_events'
                WHEN e.n = s.n THEN 'agrees' ELSE 'differs' END AS state,
           count(*) AS ip_count, sum(e.n)::BIGINT AS event_count, try_cast(sum(s.n) AS BIGINT) AS stored_event_count
    FROM seen e FULL JOIN stored s ON e.ip = s.ip
    GROUP BY 1
    """,
    seen="SELECT ip, count(*) AS n FROM raw_events WHERE ip != '' GROUP BY ip",
    stored=f"""
        SELECT DISTINCT ON (ip) ip, {t.integer("event_count")} AS n
        FROM raw_ip_locations WHERE ip != '' ORDER BY _run_id DESC, n DESC NULLS LAST
    """,
)
