"""Recommendation jobs over a ratings catalog table.

The jobs read ratings by table name from the session catalog, keep one
effective rating per user and item (the latest non-NULL one), and compute
similarities, neighbours and top-n recommendations.  ``run_item_cf`` and
``run_user_cf`` also publish their result as a table, replacing the
previous run.

The ``(spark, data_dir)`` functions register ``<data_dir>/ratings.parquet``
as the catalog view ``ratings`` and run the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import popular, purchases
from kestrel.operators import recommend as rec
from kestrel.operators.neighbors import neighbor_lists
from kestrel.operators.ratings import latest_ratings, rating_lists, rating_norms
from kestrel.operators.rules import liked_together
from kestrel.sources.catalog import read_ratings_table, register_table, write_table
from kestrel.session import persisted, read_table, share_package, table_path

RATINGS_TABLE = "ratings"


def effective_ratings(spark: SparkSession, source_table: str = RATINGS_TABLE) -> DataFrame:
    """One current rating per (user, item) from catalog table ``source_table``."""
    return latest_ratings(read_ratings_table(spark, source_table))


def run_item_cf(
    spark: SparkSession,
    source_table: str = RATINGS_TABLE,
    k: int = 10,
    n: int = 10,
    output_table: str | None = None,
) -> DataFrame:
    """Item-based CF: each user's ``n`` best unseen items via ``k`` item neighbours.

    When publishing, the effective ratings are kept (memory, then disk) for
    the run, since similarity, scoring and the seen-item filter all read them.
    """
    ratings = effective_ratings(spark, source_table)
    if not output_table:
        return rec.item_cf_recommend(ratings, k, n)
    with persisted(ratings) as kept:
        return write_table(rec.item_cf_recommend(kept, k, n), output_table)


def run_user_cf(
    spark: SparkSession,
    source_table: str = RATINGS_TABLE,
    k: int = 10,
    n: int = 10,
    output_table: str | None = None,
    truncate_similarity: bool = False,
) -> DataFrame:
    """User-based CF: each user's ``n`` best unseen items from ``k`` similar users.

    When publishing, the effective ratings are kept for the run, as above.
    """
    ratings = effective_ratings(spark, source_table)
    if not output_table:
        return rec.user_cf_recommend(ratings, k, n, truncate_similarity)
    with persisted(ratings) as kept:
        return write_table(rec.user_cf_recommend(kept, k, n, truncate_similarity), output_table)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    register_table(spark, RATINGS_TABLE, table_path(data_dir, RATINGS_TABLE))
    return effective_ratings(spark, RATINGS_TABLE)


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, item): the latest non-NULL one."""
    return _ratings(spark, data_dir)


def item_rating_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: number of effective ratings and the Euclidean norm of its ratings."""
    return rating_norms(_ratings(spark, data_dir), "item_id")


def user_rating_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of effective ratings and the Euclidean norm of their ratings."""
    return rating_norms(_ratings(spark, data_dir), "user_id")


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cosine of every co-rated item pair, both directions."""
    return rec.item_similarity(_ratings(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cosine of every pair of users sharing an item, both directions."""
    return rec.user_similarity(_ratings(spark, data_dir))


def user_similarity_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cosine on ratings truncated toward zero (3.5 counts as 3)."""
    return rec.user_similarity(_ratings(spark, data_dir), truncate=True)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's ten highest cosines, ranked (ties to the smaller id)."""
    return rec.item_neighbors(_ratings(spark, data_dir), 10)


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten highest cosines, ranked (ties to the smaller id)."""
    return rec.user_neighbors(_ratings(spark, data_dir), 10)


def item_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's ten nearest neighbours as one list ordered by rank."""
    return neighbor_lists(item_neighbors(spark, data_dir), "item_id")


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's (item, rating) history as one list sorted by item."""
    return rating_lists(_ratings(spark, data_dir), "user_id", "item_id")


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of a user's rated items that the user has not rated, with how many rated items led there."""
    ratings = _ratings(spark, data_dir)
    return rec.unseen_candidates(ratings, rec.item_neighbors(ratings, 10))


def item_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based CF: each user's ten best unseen items through ten item neighbours."""
    _ratings(spark, data_dir)
    return run_item_cf(spark, RATINGS_TABLE, k=10, n=10)


def user_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based CF: each user's ten best unseen items from their ten most similar users."""
    _ratings(spark, data_dir)
    return run_user_cf(spark, RATINGS_TABLE, k=10, n=10)


def user_cf_recommend_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based CF with cosines on truncated ratings and scores on full ratings."""
    _ratings(spark, data_dir)
    return run_user_cf(spark, RATINGS_TABLE, k=10, n=10, truncate_similarity=True)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out items the top tens of item CF, user CF and plain popularity find.

    Ratings whose timestamp ends in 8 or 9 are held out.
    """
    ratings = _ratings(spark, data_dir)
    held_out = F.coalesce(F.pmod("ts", F.lit(10)) >= 8, F.lit(False))
    train, test = ratings.where(~held_out), ratings.where(held_out)
    methods = {
        "item_cf": rec.item_cf_recommend(train, 10, 10),
        "user_cf": rec.user_cf_recommend(train, 10, 10),
        "popular": popular.popular_recommend(train, test.select("user_id").distinct(), 10),
    }
    return popular.held_out_hits(methods, test)


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why item-based CF recommends each item: up to three items the user rated that speak most for it."""
    return rec.recommendation_reasons(_ratings(spark, data_dir), 10, 10, 3)


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules for bundles: users who rate this item, or these two, with 4 or more do so for that one as well."""
    return liked_together(_ratings(spark, data_dir))


def purchase_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parts to offer each customer next, learnt from what all customers bought."""
    share_package(spark)
    orders, lines = (read_table(spark, data_dir, name) for name in ("orders", "lineitem"))
    return purchases.purchase_recommend(purchases.purchase_counts(orders, lines), 10)


# Reference SQL (DuckDB dialect) for the results above, over a view named
# ``ratings``; tests compare the Spark jobs with it.
EFFECTIVE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, item_id
                            ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""

RATINGS_LATEST_SQL = EFFECTIVE_RATINGS_SQL

ITEM_RATING_NORMS_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL})
SELECT item_id, count(*) AS n_ratings, sqrt(sum(rating * rating)) AS norm
FROM e GROUP BY item_id
"""

USER_RATING_NORMS_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL})
SELECT user_id, count(*) AS n_ratings, sqrt(sum(rating * rating)) AS norm
FROM e GROUP BY user_id
"""


def _cosine_sql(entity: str, through: str, value: str = "rating") -> str:
    return f"""
WITH e AS (SELECT user_id, item_id, {value} AS r FROM ({EFFECTIVE_RATINGS_SQL})),
n AS (SELECT {entity} AS id, sqrt(sum(r * r)) AS norm FROM e GROUP BY {entity}),
d AS (SELECT a.{entity} AS i, b.{entity} AS j, sum(a.r * b.r) AS dot
      FROM e a JOIN e b ON a.{through} = b.{through} AND a.{entity} <> b.{entity}
      GROUP BY 1, 2)
SELECT d.i AS {entity}, d.j AS neighbor_id, d.dot / (ni.norm * nj.norm) AS cos
FROM d JOIN n ni ON ni.id = d.i JOIN n nj ON nj.id = d.j
WHERE ni.norm > 0 AND nj.norm > 0
"""


ITEM_SIMILARITY_SQL = _cosine_sql("item_id", "user_id")
USER_SIMILARITY_SQL = _cosine_sql("user_id", "item_id")
USER_SIMILARITY_TRUNCATED_SQL = _cosine_sql("user_id", "item_id", "trunc(rating)")


def _neighbors_sql(similarity_sql: str, entity: str) -> str:
    return f"""
SELECT {entity}, neighbor_id, cos, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY {entity}
                               ORDER BY round(cos, 9) DESC, neighbor_id) AS rank
  FROM ({similarity_sql}))
WHERE rank <= 10
"""


ITEM_NEIGHBORS_SQL = _neighbors_sql(ITEM_SIMILARITY_SQL, "item_id")
USER_NEIGHBORS_SQL = _neighbors_sql(USER_SIMILARITY_SQL, "user_id")

ITEM_NEIGHBOR_LISTS_SQL = f"""
SELECT item_id,
       list(struct_pack(rank := rank, neighbor_id := neighbor_id, cos := cos) ORDER BY rank) AS neighbors
FROM ({ITEM_NEIGHBORS_SQL}) GROUP BY item_id
"""

USER_ITEM_LISTS_SQL = f"""
SELECT user_id,
       list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id) AS items
FROM ({EFFECTIVE_RATINGS_SQL}) GROUP BY user_id
"""

UNSEEN_CANDIDATES_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL})
SELECT e.user_id, nb.neighbor_id AS item_id, count(*) AS n_sources
FROM e JOIN nb ON nb.item_id = e.item_id
WHERE NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = e.user_id AND s.item_id = nb.neighbor_id)
GROUP BY 1, 2
"""


def _top_scores_sql(scores_sql: str) -> str:
    return f"""
SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
  FROM ({scores_sql}))
WHERE rank <= 10
"""


ITEM_CF_RECOMMEND_SQL = _top_scores_sql(f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL})
SELECT e.user_id, nb.neighbor_id AS item_id, sum(e.rating * nb.cos) AS score
FROM e JOIN nb ON nb.item_id = e.item_id
WHERE NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = e.user_id AND s.item_id = nb.neighbor_id)
GROUP BY 1, 2
""")


def _user_cf_sql(neighbors_sql: str) -> str:
    return _top_scores_sql(f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}), nb AS ({neighbors_sql})
SELECT nb.user_id, e.item_id, sum(nb.cos * e.rating) AS score
FROM nb JOIN e ON e.user_id = nb.neighbor_id
WHERE NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = nb.user_id AND s.item_id = e.item_id)
GROUP BY 1, 2
""")


USER_CF_RECOMMEND_SQL = _user_cf_sql(USER_NEIGHBORS_SQL)
USER_CF_RECOMMEND_TRUNCATED_SQL = _user_cf_sql(
    _neighbors_sql(USER_SIMILARITY_TRUNCATED_SQL, "user_id")
)

_TRAIN_SQL = f"SELECT * FROM ({EFFECTIVE_RATINGS_SQL}) WHERE coalesce(((ts % 10) + 10) % 10 < 8, true)"

RECOMMENDER_COMPARISON_SQL = f"""
WITH train AS ({_TRAIN_SQL}),
test AS (SELECT user_id, item_id FROM ({EFFECTIVE_RATINGS_SQL}) WHERE ((ts % 10) + 10) % 10 >= 8),
users AS (SELECT DISTINCT user_id FROM test),
items AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id),
popular AS (
  SELECT user_id, item_id FROM (
    SELECT u.user_id, i.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY i.n DESC, i.item_id) AS rank
    FROM users u, items i
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.item_id = i.item_id))
  WHERE rank <= 10),
given AS (
  SELECT 'item_cf' AS method, user_id, item_id FROM ({ITEM_CF_RECOMMEND_SQL.replace(EFFECTIVE_RATINGS_SQL, _TRAIN_SQL)})
  UNION ALL SELECT 'user_cf', user_id, item_id FROM ({USER_CF_RECOMMEND_SQL.replace(EFFECTIVE_RATINGS_SQL, _TRAIN_SQL)})
  UNION ALL SELECT 'popular', user_id, item_id FROM popular),
scored AS (
  SELECT g.method, g.user_id, t.item_id IS NOT NULL AS hit
  FROM given g SEMI JOIN users USING (user_id) LEFT JOIN test t ON t.user_id = g.user_id AND t.item_id = g.item_id),
sums AS (
  SELECT method, count(s.user_id) AS n_recommended, count(*) FILTER (WHERE hit) AS n_hits,
         count(DISTINCT s.user_id) FILTER (WHERE hit) AS n_hit_users
  FROM (VALUES ('item_cf'), ('user_cf'), ('popular')) m(method) LEFT JOIN scored s USING (method)
  GROUP BY method),
totals AS (SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM test) AS n_test)
SELECT method, n_users, n_recommended, n_hits, n_hits / nullif(n_recommended, 0) AS precision,
       n_hits / nullif(n_test, 0) AS recall, n_hit_users / nullif(n_users, 0) AS hit_rate
FROM sums, totals
"""

RECOMMENDATION_REASONS_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL}), given AS ({ITEM_CF_RECOMMEND_SQL}),
c AS (SELECT g.user_id, g.item_id, e.item_id AS reason_item_id, e.rating * nb.cos AS contribution
      FROM given g JOIN nb ON nb.neighbor_id = g.item_id JOIN e ON e.user_id = g.user_id AND e.item_id = nb.item_id
      WHERE e.rating * nb.cos > 0)
SELECT user_id, item_id, CAST(reason_rank AS INTEGER) AS reason_rank, reason_item_id, contribution FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(contribution, 9) DESC, reason_item_id) AS reason_rank FROM c)
WHERE reason_rank <= 3
"""

LIKED_TOGETHER_RULES_SQL = f"""
WITH l AS (SELECT user_id, item_id FROM ({EFFECTIVE_RATINGS_SQL}) WHERE rating >= 4),
t AS (SELECT count(DISTINCT user_id) AS n FROM l),
one AS (SELECT item_id, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS n FROM l a JOIN l b USING (user_id), t
      WHERE a.item_id < b.item_id GROUP BY a.item_id, b.item_id, t.n HAVING count(*) >= 5 AND count(*) * 1000 >= t.n),
tr AS (SELECT p.a, p.b, z.item_id AS c, count(*) AS n
       FROM p JOIN l x ON x.item_id = p.a JOIN l y ON y.item_id = p.b AND y.user_id = x.user_id
       JOIN l z ON z.user_id = x.user_id AND z.item_id > p.b, t
       GROUP BY p.a, p.b, z.item_id, t.n HAVING count(*) >= 5 AND count(*) * 1000 >= t.n),
r AS (SELECT a AS antecedent_1, NULL::BIGINT AS antecedent_2, b AS consequent, n FROM p
      UNION ALL SELECT b, NULL, a, n FROM p
      UNION ALL SELECT a, b, c, n FROM tr UNION ALL SELECT a, c, b, n FROM tr UNION ALL SELECT b, c, a, n FROM tr)
SELECT antecedent_1, antecedent_2, consequent, r.n AS n_users, r.n / coalesce(p.n, o.n) AS confidence,
       r.n / coalesce(p.n, o.n) / (k.n / t.n) AS lift
FROM r JOIN one o ON o.item_id = antecedent_1 JOIN one k ON k.item_id = consequent
LEFT JOIN p ON p.a = antecedent_1 AND p.b = antecedent_2, t
"""
