SELECT * FROM {{facet_options}} WHERE facet = 'city'
