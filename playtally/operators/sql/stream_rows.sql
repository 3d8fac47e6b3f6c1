SELECT * FROM ${stored_plays} WHERE record_type = 'stream'
