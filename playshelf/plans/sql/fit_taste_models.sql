-- uses: models
SELECT * FROM models
