SELECT * FROM airport_votes
