-- uses: cleaned_records
FROM cleaned_records WHERE source <> 'parent'
