WITH counted_plays AS ${stream_rows}, known_songs AS ${clean_songs}
SELECT * FROM ${items_of_plays}
