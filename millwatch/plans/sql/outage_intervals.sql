-- uses: silences
FROM silences WHERE silent_millis > 30000
