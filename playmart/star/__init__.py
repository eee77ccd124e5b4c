"""The star schema: the songplays fact table and the songs, artists, users and time dimensions."""
