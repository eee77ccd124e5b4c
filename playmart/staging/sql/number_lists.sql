list_transform(texts, lambda t: if(regexp_full_match(t, '[+-]?\d+'), try_cast(t AS BIGINT), NULL)) AS integers,
list_transform(texts, lambda t: if(regexp_full_match(t, '[-+.eE\d]+') AND isfinite(try_cast(t AS DOUBLE)),
                                   try_cast(t AS DOUBLE), NULL)) AS numbers
