-- uses: tickets
SELECT * FROM tickets
