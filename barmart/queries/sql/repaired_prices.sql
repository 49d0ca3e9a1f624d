SELECT * FROM repairs
