-- uses: distance_histogram
-- The two fullest local maxima of the slow cohort's histogram.
WITH h AS (
  SELECT bin_lo, bin_hi, lines, lag(lines) OVER (ORDER BY bin_lo) AS prev, lead(lines) OVER (ORDER BY bin_lo) AS nxt
  FROM distance_histogram WHERE cohort = 'slow'
), peaks AS (
  SELECT * FROM h WHERE lines > 0 AND (prev IS NULL OR lines > prev) AND (nxt IS NULL OR lines >= nxt)
)
SELECT CAST(rn AS INTEGER) AS peak_rank, bin_lo, bin_hi, lines FROM (
  SELECT *, row_number() OVER (ORDER BY lines DESC, bin_lo) AS rn FROM peaks
) WHERE rn <= 2
