-- Longest-common-subsequence length of keys `a` and `b`, bit-parallel over the positions of `a`.
CASE WHEN length(a) = 0 OR length(b) = 0 THEN 0 ELSE length(a) - bit_count(list_reduce(
    list_prepend(((1::HUGEINT << length(a)) - 1), list_transform(string_split(b, ''), lambda ch:
        list_sum(list_transform(range(length(a)), lambda i:
            CASE WHEN substr(a, i + 1, 1) = ch THEN (1::HUGEINT << i) ELSE 0::HUGEINT END))::HUGEINT)),
    lambda v, m: (((v + (v & m)) | (v - (v & m))) & ((1::HUGEINT << length(a)) - 1)))) END
