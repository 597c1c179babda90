-- uses: appraised_lots
SELECT row_no, score_basico FROM appraised_lots WHERE origin = 'current'
