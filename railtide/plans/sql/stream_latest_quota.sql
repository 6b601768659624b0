-- uses: quotas
SELECT * FROM quotas
