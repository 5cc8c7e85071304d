SELECT c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_acctbal, c_comment FROM customers WHERE c_companylogo IS NULL
