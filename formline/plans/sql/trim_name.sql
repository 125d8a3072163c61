-- The column `name` without leading and trailing Unicode white space.
regexp_replace(name, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g')
