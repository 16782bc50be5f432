SELECT * FROM {{facet_options}} WHERE facet = 'category'
