-- Trailing four-row duration sums per product code: each row's duration plus
-- the three rows before it, ordering rows by event_date, then duration
-- ascending with NULL first.
--
-- No window sees all rows of a product code: copies of a (pcode, day,
-- duration) collapse into a count; distinct durations of a day fall into
-- value segments of 1024; each level (durations in a segment, segments in a
-- day, days in a code) passes its last three durations to the next.  Rows
-- are expanded back from the counts, in chunks of at most a million copies
-- that are spread over the cluster first.
--
-- {rows} names the view of valid (pcode, event_date, duration) rows and
-- {partitions} the shuffle partition count.
WITH g AS (
  SELECT pcode, event_date, duration, c,
         coalesce(floor(duration / 1024), -4611686018427387904) AS seg,
         CASE WHEN duration IS NULL THEN 0 ELSE CAST(duration AS BIGINT) * c END AS s,
         CASE WHEN duration IS NULL THEN 0 ELSE c END AS n,
         array_repeat(duration, CAST(least(c, 3) AS INT)) AS tail
  FROM (SELECT pcode, event_date, duration, count(*) AS c
        FROM {rows} WHERE pcode IS NOT NULL AND event_date IS NOT NULL
        GROUP BY pcode, event_date, duration)
),
in_seg AS (
  SELECT *,
         flatten(collect_list(tail) OVER (PARTITION BY pcode, event_date, seg
                                          ORDER BY duration ASC NULLS FIRST
                                          ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS carry_all,
         row_number() OVER (PARTITION BY pcode, event_date, seg
                            ORDER BY duration DESC NULLS LAST) AS from_end
  FROM g
),
in_seg3 AS (
  SELECT *, slice(carry_all, greatest(size(carry_all) - 2, 1), least(size(carry_all), 3)) AS carry
  FROM in_seg
),
segs AS (
  SELECT pcode, event_date, seg, sum(s) AS s, sum(n) AS n,
         max(CASE WHEN from_end = 1 THEN slice(concat(carry, tail),
                                                greatest(size(concat(carry, tail)) - 2, 1),
                                                least(size(concat(carry, tail)), 3)) END) AS tail
  FROM in_seg3 GROUP BY pcode, event_date, seg
),
in_day AS (
  SELECT *,
         coalesce(sum(s) OVER (PARTITION BY pcode, event_date ORDER BY seg
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg_s,
         flatten(collect_list(tail) OVER (PARTITION BY pcode, event_date ORDER BY seg
                                          ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS carry_all,
         row_number() OVER (PARTITION BY pcode, event_date ORDER BY seg DESC) AS from_end
  FROM segs
),
in_day3 AS (
  SELECT *, slice(carry_all, greatest(size(carry_all) - 2, 1), least(size(carry_all), 3)) AS carry
  FROM in_day
),
days AS (
  SELECT pcode, event_date,
         max(CASE WHEN from_end = 1 THEN slice(concat(carry, tail),
                                                greatest(size(concat(carry, tail)) - 2, 1),
                                                least(size(concat(carry, tail)), 3)) END) AS tail
  FROM in_day3 GROUP BY pcode, event_date
),
in_key AS (
  SELECT pcode, event_date,
         flatten(collect_list(tail) OVER (PARTITION BY pcode ORDER BY event_date
                                          ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS carry_all
  FROM days
),
seg_ctx AS (
  -- Both context tables are small; join them before the value-level table.
  SELECT d.pcode, d.event_date, d.seg, concat(k.carry_all, d.carry) AS carry
  FROM in_day3 d
  JOIN in_key k ON k.pcode = d.pcode AND k.event_date = d.event_date
),
ctx AS (
  SELECT v.pcode, v.event_date, v.duration, v.c, concat(s.carry, v.carry) AS before_all
  FROM in_seg3 v
  JOIN seg_ctx s ON s.pcode = v.pcode AND s.event_date = v.event_date AND s.seg = v.seg
),
ctx3 AS (
  SELECT pcode, event_date, duration, c,
         slice(before_all, greatest(size(before_all) - 2, 1), least(size(before_all), 3)) AS before3
  FROM ctx
),
expanded AS (
  SELECT /*+ REPARTITION({partitions}, pcode, event_date, duration, chunk) */
         pcode, event_date, duration, before3,
         explode(sequence(chunk * 1000000 + 1, least((chunk + 1) * 1000000, c))) AS k
  FROM (SELECT *, explode(sequence(0, CAST((c - 1) DIV 1000000 AS BIGINT))) AS chunk FROM ctx3)
),
framed AS (
  SELECT pcode, event_date, duration, least(k, 4) AS own,
         CASE WHEN k <= 3 THEN slice(before3, greatest(size(before3) - (4 - k) + 1, 1),
                                     least(size(before3), 4 - k))
              ELSE CAST(array() AS array<int>) END AS earlier
  FROM expanded
)
SELECT pcode, event_date, duration,
       CASE WHEN size(filter(earlier, x -> x IS NOT NULL))
                 + CASE WHEN duration IS NULL THEN 0 ELSE own END > 0
            THEN aggregate(earlier, CAST(0 AS BIGINT), (acc, x) -> acc + coalesce(CAST(x AS BIGINT), 0))
                 + CASE WHEN duration IS NULL THEN 0 ELSE own * CAST(duration AS BIGINT) END
       END AS sum_duration
FROM framed
