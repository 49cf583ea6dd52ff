SELECT *,
    [regexp_replace(c, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
     FOR c IN cells] AS stripped,
    len([c FOR c IN cells IF c <> '']) > 0 AS is_filled,
    len([c FOR c IN cells IF contains(c, 'Notes:')]) > 0 AS is_marker
FROM sheet_rows
