"""The city catalog and the province, canton and parish hierarchy."""
