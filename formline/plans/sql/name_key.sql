-- Matching key of the column `name`: Latin-1 supplement deleted, other non-alphanumerics to spaces,
-- lower-cased, tokens sorted by code point and joined with one space.
array_to_string(list_sort(list_filter(string_split(lower(regexp_replace(regexp_replace(name,
    '[\x80-\xFF]', '', 'g'), '[^\pL\pN]', ' ', 'g')), ' '), lambda t: t <> '')), ' ')
