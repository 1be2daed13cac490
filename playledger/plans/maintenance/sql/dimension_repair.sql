-- uses: blank_rows
SELECT * FROM blank_rows WHERE new_value IS NOT NULL
