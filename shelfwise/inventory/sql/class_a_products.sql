FROM ${abc_classification}
WHERE abc_class = 'A'
