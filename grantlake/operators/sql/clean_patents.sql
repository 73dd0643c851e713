SELECT * FROM patents
