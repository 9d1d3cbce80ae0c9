-- The characters with the Unicode property White_Space.
SELECT string_agg(chr(code::INT), '') AS ws
FROM range(9, 12289) AS codes(code)
WHERE code <= 13 OR code BETWEEN 8192 AND 8202
   OR code IN (32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
