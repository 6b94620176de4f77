SELECT block_day,
    list_max([b FOR b IN [0, 1, 7, 30, 90, 365] IF b <= block_day - made::DATE]) AS band_from,
    count(*) AS n_outputs, sum(satoshi)::DECIMAL(38, 0) AS satoshi
FROM days JOIN lifetimes ON made < block_day + 1 AND coalesce(spent, 'infinity') >= block_day + 1
GROUP BY ALL
