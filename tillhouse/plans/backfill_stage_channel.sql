SELECT * FROM staged_channels
