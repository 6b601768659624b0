-- uses: quotas
SELECT * EXCLUDE (ticket_reserved, snapshots) FROM quotas
