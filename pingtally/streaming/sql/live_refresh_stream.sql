SELECT * FROM ${attempts_by_minute} WHERE date = '2020-02-09'
