WITH ${shared/feed}
SELECT ${shared/priced_columns} FROM priced
