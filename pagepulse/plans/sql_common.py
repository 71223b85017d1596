"""Building blocks of the DuckDB reference queries used to test the jobs.

Each job module keeps its own reference SQL as a constant beside the job; the
pieces here are the common table expressions those constants share. They
state the rules plainly (row_number, correlated ordering, a cross join with
the hop numbers), independently of how the Spark jobs compute them.
"""

VALID_VIEWS = """
valid AS (
  SELECT DISTINCT ON ("offset") "offset", ts, userid, pageid, viewtime
  FROM pageviews
  WHERE userid IS NOT NULL AND pageid IS NOT NULL AND viewtime IS NOT NULL
)"""

SNAPSHOT_GENDERS = """
latest AS (
  SELECT * FROM user_changes WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1
),
genders AS (SELECT userid, gender FROM latest WHERE NOT deleted),
joined AS (
  SELECT v.*, g.gender FROM valid v LEFT JOIN genders g ON g.userid = v.userid
)"""

AS_OF_GENDERS = """
changes AS (SELECT DISTINCT ON ("offset") * FROM user_changes WHERE userid IS NOT NULL),
in_force AS (
  SELECT v."offset", CASE WHEN c.deleted THEN NULL ELSE c.gender END AS gender,
         row_number() OVER (PARTITION BY v."offset" ORDER BY c.ts DESC, c."offset" DESC) AS rn
  FROM valid v JOIN changes c ON c.userid = v.userid AND c.ts <= v.ts
),
joined AS (
  SELECT v.*, f.gender FROM valid v LEFT JOIN in_force f ON f."offset" = v."offset" AND f.rn = 1
)"""

ARRIVAL_STREAM_TIME = """
timed AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS stream_time
  FROM joined
)"""


def windowed(source: str, size_seconds: int, slide_seconds: int, name: str = "pairs") -> str:
    """Expand each row of ``source`` to the epoch-aligned windows holding its ts."""
    hops = size_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    return f"""
{name} AS (
  SELECT s.*,
         to_timestamp((epoch_us(s.ts) // {slide_us} - h.i) * {slide_seconds}) AS window_start,
         to_timestamp((epoch_us(s.ts) // {slide_us} - h.i) * {slide_seconds} + {size_seconds})
           AS window_end
  FROM {source} s CROSS JOIN range({hops}) AS h(i)
)"""


PAGE_STATS = """
stats AS (
  SELECT window_start, window_end, gender, pageid,
         CAST(sum(viewtime) AS BIGINT) AS totalviewtime,
         CAST(count(DISTINCT userid) AS INTEGER) AS usercount
  FROM pairs GROUP BY ALL
)"""

TOP_TEN = """
SELECT window_start, window_end, gender, pageid, totalviewtime, usercount,
       CAST(row_number() OVER (PARTITION BY window_start, gender
                               ORDER BY totalviewtime DESC, pageid) AS INTEGER) AS rank
FROM stats
QUALIFY rank <= 10"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
