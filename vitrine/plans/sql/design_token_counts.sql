-- Occurrences of each design feature token (split at ' + ', line breaks and ', ').
SELECT token, count(*) AS occurrences
FROM (SELECT regexp_replace(lower(unnest(string_split(
               replace(replace(replace(design, ' + ', ', '), chr(13) || chr(10), ', '), chr(10), ', '), ', '))),
             '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS token
      FROM phone_variants WHERE design IS NOT NULL)
GROUP BY token
