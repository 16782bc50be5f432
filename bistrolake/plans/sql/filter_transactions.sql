SELECT * FROM {{build_dimension}} WHERE list_contains(transactions, 'delivery')
