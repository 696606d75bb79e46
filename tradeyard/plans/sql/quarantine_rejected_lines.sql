-- uses: curation
SELECT file_path, line_no, reason, line FROM quarantine
