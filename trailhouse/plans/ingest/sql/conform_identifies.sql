-- uses: load_identify_records
SELECT * FROM load_identify_records
