SELECT * FROM account_groups
