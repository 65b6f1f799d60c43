SELECT * FROM clean_costs
