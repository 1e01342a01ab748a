SELECT row_number() OVER (ORDER BY
    l_orderkey NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST, l_linenumber NULLS FIRST,
    l_quantity NULLS FIRST, l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_tax NULLS FIRST,
    l_returnflag NULLS FIRST, l_linestatus NULLS FIRST, l_shipdate NULLS FIRST) AS row_no, *
FROM lineitem
