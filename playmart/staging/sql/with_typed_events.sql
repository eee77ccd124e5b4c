-- Typed events from log_fields, whose names are those of the columns.
logged AS (
    SELECT file_path,
           texts[list_position(names, 'artist')] AS artist,
           texts[list_position(names, 'auth')] AS auth,
           texts[list_position(names, 'firstname')] AS firstname,
           texts[list_position(names, 'gender')] AS gender,
           try_cast(integers[list_position(names, 'iteminsession')] AS INT) AS iteminsession,
           texts[list_position(names, 'lastname')] AS lastname,
           numbers[list_position(names, 'length')] AS length,
           texts[list_position(names, 'level')] AS level,
           texts[list_position(names, 'location')] AS location,
           texts[list_position(names, 'method')] AS method,
           texts[list_position(names, 'page')] AS page,
           numbers[list_position(names, 'registration')] AS registration,
           integers[list_position(names, 'sessionid')] AS sessionid,
           texts[list_position(names, 'song')] AS song,
           try_cast(integers[list_position(names, 'status')] AS INT) AS status,
           integers[list_position(names, 'ts')] AS ts,
           texts[list_position(names, 'useragent')] AS useragent,
           integers[list_position(names, 'userid')] AS userid
    FROM (SELECT *, ${number_lists} FROM log_fields)
)
