-- uses: offer
SELECT * FROM offer
