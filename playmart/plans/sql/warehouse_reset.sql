SELECT table_name, column_names, rows_before::BIGINT AS rows_before, 0::BIGINT AS rows_after
FROM (VALUES
    ('staging_events',
     'artist,auth,firstname,gender,iteminsession,lastname,length,level,location,method,page,registration,'
         || 'sessionid,song,status,ts,useragent,userid',
     (SELECT count(*) FROM staging_events)),
    ('staging_songs',
     'song_id,title,duration,year,num_songs,artist_id,artist_latitude,artist_longitude,artist_location,artist_name',
     (SELECT count(*) FROM staging_songs)),
    ('songplays', 'songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,user_agent', 0),
    ('users', 'user_id,first_name,last_name,gender,level', 0),
    ('songs', 'song_id,title,artist_id,year,duration', 0),
    ('artists', 'artist_id,name,location,latitude,longitude', 0),
    ('time', 'start_time,hour,day,week,month,year,weekday', 0)
) t(table_name, column_names, rows_before)
