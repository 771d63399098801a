SELECT track_id,
       regexp_replace(regexp_replace(
         array_to_string(list_filter(list_transform(string_split(
           regexp_replace(regexp_replace(regexp_replace(lyrics, '\[[^\]\n]*\]', '', 'g'), '\([^)\n]*\)', '', 'g'), '[\[\]()]', '', 'g'),
           chr(10)), lambda l: regexp_replace(l, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g')), lambda l: l <> ''), chr(10)),
         '^[^\n]*?Lyrics[\s\x0B\x{85}\pZ]?', ''), 'Embed$', '') AS lyrics
FROM lyrics_catalog WHERE lyrics IS NOT NULL
