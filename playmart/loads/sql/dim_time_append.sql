${dim_time}
