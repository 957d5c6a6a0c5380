SELECT *, list_transform(string_split(bare, ';'), lambda field: trim(field, ' ')) AS fields
FROM (SELECT *, regexp_replace(regexp_replace(line, '\A\x{FEFF}', ''), '\r\z', '') AS bare FROM dump_lines)
