-- uses: good_extract_records
SELECT * EXCLUDE (row_no) FROM good_extract_records
