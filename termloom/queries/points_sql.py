"""DuckDB reference SQL for the 2-D point queries."""

from termloom.queries.catalog_sql import CENTRES, POINTS


def _nearest_centre_sql(centres_table: str) -> str:
    """Build a query that assigns each point to its nearest centre for each value of ``k``."""
    return f"""
    SELECT k, line_id, p.x, p.y,
        min({{'squared': (p.x - c.x) ** 2 + (p.y - c.y) ** 2, 'id': cluster_id}}) AS best,
        best['squared'] AS squared, best['id'] AS joined
    FROM points p, {centres_table} c GROUP BY k, line_id, p.x, p.y"""


def _kmeans_ctes(min_k: str, passes: int = 20) -> str:
    """Build CTEs that unroll k-means from the first k centres, for each k >= ``min_k``.

    ``history`` holds the centres at every iteration, ``ends`` the iteration at which each run
    stops, and ``final`` the centres at that iteration.
    """
    iteration_ctes = [f"""centres_{i} AS MATERIALIZED (
            SELECT k, {i} AS iteration, cluster_id, avg(p.x) AS x, avg(p.y) AS y,
                count(*) AS members, sqrt((avg(p.x) - c.x) ** 2 + (avg(p.y) - c.y) ** 2) AS moved
            FROM (SELECT *, joined AS cluster_id FROM ({_nearest_centre_sql(f'centres_{i - 1}')})) p
            JOIN centres_{i - 1} c USING (k, cluster_id) GROUP BY k, cluster_id, c.x, c.y
        )""" for i in range(1, passes + 1)]
    return f"""{POINTS}, {CENTRES},
    centres_0 AS (
        SELECT last.cluster_id + 1 AS k, 0 AS iteration, c.*
        FROM centres c JOIN centres last ON c.cluster_id <= last.cluster_id WHERE k >= {min_k}
    ),
    {', '.join(iteration_ctes)},
    history AS ({' UNION ALL BY NAME '.join(f'FROM centres_{i}' for i in range(passes + 1))}),
    shifts AS (
        SELECT k, iteration, count(*)::INT AS clusters, sum(moved) AS shift
        FROM history WHERE iteration > 0 GROUP BY ALL
    ),
    ends AS (
        SELECT k, min(iteration) AS passes FROM shifts
        WHERE shift < 0.8 OR iteration = {passes} GROUP BY k
    ),
    final AS (FROM history JOIN ends USING (k) WHERE iteration = passes)"""


_CENTRE_COUNT = "(SELECT count(*) FROM centres)"
_ONE_PASS_CTES = _kmeans_ctes(_CENTRE_COUNT, passes=1)
_FULL_RUN_CTES = _kmeans_ctes(_CENTRE_COUNT)

PARSED_POINTS = f"WITH {POINTS} FROM points"

ASSIGN_POINTS = f"""
WITH {_ONE_PASS_CTES}
SELECT line_id, x, y, joined AS cluster_id, sqrt(squared) AS distance FROM ({_nearest_centre_sql('centres_0')})
"""

POINT_CENTROIDS = (
    f"WITH {_ONE_PASS_CTES} SELECT cluster_id, x, y, members FROM centres_1"
)

KMEANS_POINTS_ONE_PASS = (
    f"WITH {_ONE_PASS_CTES} SELECT cluster_id, x, y, members, moved FROM centres_1"
)

KMEANS_POINTS = (
    f"WITH {_FULL_RUN_CTES} SELECT cluster_id, x, y, members, passes FROM final"
)

KMEANS_POINTS_RESUME = f"""
WITH {_FULL_RUN_CTES}
SELECT iteration, clusters, if(shift < 1e-9, 0, shift) AS shift
FROM shifts JOIN ends USING (k) WHERE iteration <= passes
"""

KMEANS_POINTS_K_SWEEP = f"""
WITH {_kmeans_ctes('2')}, costs AS (SELECT k, sum(squared) AS cost FROM ({_nearest_centre_sql('final')}) GROUP BY k)
SELECT k, passes, count(*)::INT AS clusters, cost FROM final JOIN costs USING (k) GROUP BY ALL
"""

POINT_OUTLIERS = f"""
WITH {_FULL_RUN_CTES}
SELECT line_id, joined AS cluster_id, sqrt(squared) AS distance,
    sqrt(avg(squared) OVER (PARTITION BY joined)) AS radius
FROM ({_nearest_centre_sql('final')}) QUALIFY distance > 3 * radius
"""

POINT_SILHOUETTE = f"""
WITH {_FULL_RUN_CTES},
earlier AS (FROM history JOIN ends USING (k) WHERE iteration = passes - 1),
members AS MATERIALIZED ({_nearest_centre_sql('earlier')}),
clusters AS (
    SELECT joined, count(*) AS n, sum(x) AS x, sum(y) AS y, sum(x * x + y * y) AS squares
    FROM members GROUP BY joined
),
means AS (
    SELECT line_id, p.joined = c.joined AS is_own,
        (n * (p.x * p.x + p.y * p.y) - 2 * (p.x * c.x + p.y * c.y) + squares)
            / nullif(n - is_own::INT, 0) AS mean
    FROM members p, clusters c
),
sides AS (
    SELECT line_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
    FROM means GROUP BY line_id
)
SELECT joined AS cluster_id, count(*) AS members,
    avg(if(a != b, (b - a) / greatest(a, b), 0)) AS silhouette
FROM members LEFT JOIN sides USING (line_id) GROUP BY joined
"""
