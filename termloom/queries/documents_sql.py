"""Reference DuckDB SQL for the document clustering queries.

Queries with random initialization are omitted because their expected results are not fixed.
"""

from termloom.queries.catalog_sql import (
    CLASS_CELLS,
    LABELLED_VECTORS,
    VOCABULARY,
    dense_vector_ctes,
    rank,
)


def cosine_kmeans_ctes(num_iterations: int, sort_order: str = "DESC") -> str:
    """Return CTEs ``joined_<i>`` and ``centroids_<i>`` that unroll k-means within each ``scope``.

    Requires the input CTEs ``cells(id, scope, dim, weight)`` and
    ``centroids_0(cluster_id, scope, dim, weight)``, which must contain only non-zero weights.
    """
    iteration_ctes = [f"""joined_{i} AS MATERIALIZED (
            SELECT {i} AS iteration, id, cluster_id,
                coalesce(dot, 0) / sqrt(v.square) / sqrt(c.square) AS similarity,
                sqrt(greatest(v.square + c.square - 2 * coalesce(dot, 0), 0)) AS distance
            FROM squares v
            JOIN (
                SELECT scope, cluster_id, sum(weight * weight) AS square
                FROM centroids_{i - 1} GROUP BY ALL
            ) c USING (scope)
            LEFT JOIN (
                SELECT id, cluster_id, sum(v.weight * c.weight) AS dot
                FROM cells v JOIN centroids_{i - 1} c USING (scope, dim) GROUP BY ALL
            ) USING (id, cluster_id)
            QUALIFY row_number() OVER (
                PARTITION BY id ORDER BY round(similarity, 12) {sort_order}, cluster_id
            ) = 1
        ),
        centroids_{i} AS MATERIALIZED (
            SELECT iteration, cluster_id, scope, dim, sum(weight) / members AS weight, members
            FROM cells JOIN (
                SELECT *, count(*) OVER (PARTITION BY cluster_id) AS members FROM joined_{i}
            ) USING (id)
            GROUP BY iteration, cluster_id, scope, dim, members HAVING sum(weight) != 0
        )""" for i in range(1, num_iterations + 1)]
    return f"""
    squares AS MATERIALIZED (
        SELECT id, scope, sum(weight * weight) AS square FROM cells GROUP BY ALL
    ),
    {', '.join(iteration_ctes)},
    all_joined AS ({' UNION ALL '.join(f'FROM joined_{i + 1}' for i in range(num_iterations))}),
    all_centroids AS ({' UNION ALL '.join(f'FROM centroids_{i + 1}' for i in range(num_iterations))})"""


_VECTOR_CTES = f"""{VOCABULARY}, {dense_vector_ctes('vector')},
vectors AS (
    SELECT line_id, line_id AS id, doc, split_part(doc, '.', 1) AS label
    FROM vector_parsed WHERE NOT bad_shape AND NOT bad_number
)"""

_SAVED_CENTROID_CTES = f"""{_VECTOR_CTES}, {dense_vector_ctes('centroid')},
cells AS (SELECT line_id AS id, 0 AS scope, idx AS dim, weight FROM vector_cells),
centroids_0 AS (
    SELECT doc AS cluster_id, 0 AS scope, idx AS dim, weight FROM centroid_cells
    QUALIFY line_id = max(line_id) OVER (PARTITION BY doc)
)"""
_FIVE_ITERATION_CTES = f"{_SAVED_CENTROID_CTES}, {cosine_kmeans_ctes(5)}"
_SELECT_ASSIGNMENTS = (
    "SELECT line_id, doc, cluster_id, similarity, distance FROM vectors"
)

PARSED_DENSE_VECTORS = f"""
WITH {_VECTOR_CTES}
SELECT line_id, doc, numbers AS weights FROM vector_parsed SEMI JOIN vector_cells USING (line_id)
"""

PARSED_LABELLED_VECTORS = f"""
WITH {LABELLED_VECTORS}
SELECT line_id, doc, terms, numbers AS weights FROM labelled_parsed
WHERE NOT bad_shape AND NOT bad_number AND len([v FOR v IN numbers IF v != 0]) > 0
"""

DENSE_CLASS_CENTROIDS = f"""
WITH {_VECTOR_CTES},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS members
    FROM vectors SEMI JOIN vector_cells USING (line_id)
)
SELECT label, idx, term, sum(weight) / members AS weight, members
FROM vector_cells JOIN sized USING (line_id) JOIN vocabulary ON idx = pos
GROUP BY label, idx, term, members HAVING sum(weight) != 0
"""

ASSIGN_DOCUMENTS = f"""
WITH {_SAVED_CENTROID_CTES}, {cosine_kmeans_ctes(1)} {_SELECT_ASSIGNMENTS} LEFT JOIN joined_1 USING (id)
"""

ASSIGN_LEAST_SIMILAR = f"""
WITH {_SAVED_CENTROID_CTES}, {cosine_kmeans_ctes(1, 'ASC')} {_SELECT_ASSIGNMENTS} LEFT JOIN joined_1 USING (id)
"""

CLUSTERING_LOSS = f"SELECT coalesce(sum(distance), 0) AS loss FROM ({ASSIGN_DOCUMENTS})"

CLUSTER_ASSIGNMENTS = (
    f"WITH {_FIVE_ITERATION_CTES} {_SELECT_ASSIGNMENTS} JOIN joined_5 USING (id)"
)

KMEANS_DOCUMENTS_FROM_FILE = f"""
WITH {_FIVE_ITERATION_CTES}
SELECT cluster_id, dim AS idx, term, weight, members FROM centroids_5 JOIN vocabulary ON dim = pos
"""

KMEANS_DOCUMENTS_UNTIL_STABLE = f"""
WITH {_SAVED_CENTROID_CTES}, {cosine_kmeans_ctes(20)},
stable AS (
    SELECT iteration FROM all_joined GROUP BY iteration
    QUALIFY iteration = 20
        OR abs(sum(distance) - lag(sum(distance)) OVER (ORDER BY iteration)) < 0.5
)
SELECT line_id, doc, cluster_id, iteration AS passes FROM vectors JOIN all_joined USING (id)
WHERE iteration = (SELECT min(iteration) FROM stable)
"""

CLUSTER_LOSS_HISTORY = f"""
WITH {_FIVE_ITERATION_CTES}
SELECT iteration, count(DISTINCT cluster_id)::INT AS clusters, sum(distance) AS loss
FROM all_joined GROUP BY iteration
"""

CLUSTER_TERM_HISTORY = f"""
WITH {_FIVE_ITERATION_CTES}
SELECT iteration, cluster_id, {rank('round(weight, 12) DESC, term', 'iteration, cluster_id')},
    term, weight
FROM all_centroids JOIN vocabulary ON dim = pos QUALIFY term_rank <= 10
"""

CLUSTER_CLASS_TABLE = f"""
WITH {_FIVE_ITERATION_CTES},
sizes AS (
    SELECT cluster_id, label, count(*) AS members FROM vectors JOIN joined_5 USING (id) GROUP BY ALL
)
SELECT *, members / sum(members) OVER (PARTITION BY cluster_id) AS cluster_share,
    members / sum(members) OVER (PARTITION BY label) AS class_share
FROM sizes
"""

CLUSTER_EXEMPLARS = f"""
WITH {_FIVE_ITERATION_CTES},
cosines AS (
    SELECT cluster_id, doc,
        sum(c.weight * coalesce(v.weight, 0)) / sqrt(square * sum(c.weight * c.weight)) AS cosine
    FROM vectors JOIN joined_5 USING (id) JOIN squares USING (id)
    JOIN centroids_5 c USING (cluster_id) LEFT JOIN cells v USING (id, dim)
    GROUP BY id, cluster_id, doc, square
),
docs AS (SELECT cluster_id, doc, max(cosine) AS similarity FROM cosines GROUP BY ALL)
SELECT cluster_id, {rank('round(similarity, 12) DESC, doc', 'cluster_id', 'doc_rank')},
    doc, similarity
FROM docs QUALIFY doc_rank <= 5
"""

KMEANS_WITHIN_CLASSES = f"""
WITH {_VECTOR_CTES},
cells AS MATERIALIZED (
    SELECT id, label AS scope, idx AS dim, weight FROM vector_cells JOIN vectors USING (line_id)
),
centroids_0 AS (
    SELECT id AS cluster_id, scope, dim, weight FROM cells
    QUALIFY dense_rank() OVER (PARTITION BY scope ORDER BY id) <= 3
),
{cosine_kmeans_ctes(5)}
SELECT line_id, label, cluster_id FROM vectors JOIN joined_5 USING (id)
"""

KMEANS_EMBEDDINGS = f"""
WITH cells AS MATERIALIZED (
    FROM (
        SELECT vec_id AS id, 0 AS scope, generate_subscripts(embedding, 1) AS dim,
            unnest(embedding)::DOUBLE AS weight
        FROM embeddings
        WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
    )
    WHERE weight != 0
),
centroids_0 AS (
    SELECT id AS cluster_id, scope, dim, weight FROM cells
    QUALIFY dense_rank() OVER (ORDER BY id) <= 10
),
{cosine_kmeans_ctes(5)}
SELECT id AS vec_id, cluster_id, similarity FROM joined_5
"""

KMEANS_FROM_CLASSES = f"""
WITH {CLASS_CELLS},
cells AS (SELECT file_path AS id, 0 AS scope, term AS dim, weight FROM weights WHERE weight != 0),
centroids_0 AS (SELECT label AS cluster_id, 0 AS scope, term AS dim, weight FROM class_cells),
{cosine_kmeans_ctes(5)}
SELECT file_path, label, cluster_id, similarity FROM files LEFT JOIN joined_5 ON id = file_path
"""
