-- 200 * LCS / (len(a) + len(b)) of keys `a` and `b`; 0 when both are empty.
CASE WHEN length(a) + length(b) = 0 THEN 0.0 ELSE 200.0 * ({key_lcs}) / (length(a) + length(b)) END
