-- Every white space character, once.
SELECT string_agg(chr(point), '')
FROM unnest([
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8200,
    8201, 8202, 8232, 8233, 8287, 12288
]) AS points(point)
