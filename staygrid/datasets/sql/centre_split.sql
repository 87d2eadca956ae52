-- uses: centre_stays AS stays, hashed_split AS splits
SELECT * FROM splits
