-- One entry for each different sequence of bytes.
-- uses: entries
SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY raw_line) = 1
