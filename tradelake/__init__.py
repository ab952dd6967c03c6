"""Process daily files of versioned trade records into tables of valid and rejected trades."""
