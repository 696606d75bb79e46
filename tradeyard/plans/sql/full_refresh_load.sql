-- uses: curation
SELECT * FROM rebuilt
