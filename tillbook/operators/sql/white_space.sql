-- Unicode white space and the separators U+001C to U+001F, as one string.
SELECT string_agg(chr(code::INTEGER), '')
FROM unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288])
    AS spaces(code)
