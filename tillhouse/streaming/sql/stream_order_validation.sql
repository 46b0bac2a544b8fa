-- uses: judged_lines
SELECT * EXCLUDE (copies, reason) FROM judged_lines WHERE reason IS NULL
