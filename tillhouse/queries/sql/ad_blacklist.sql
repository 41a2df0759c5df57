SELECT * FROM bans
