SELECT * FROM {{build_dimension}} WHERE list_has_any(category_titles, ['Noodle Houses', 'Taprooms'])
