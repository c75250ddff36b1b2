"""The nine dashboard reports. Each transforms the pings of one run into report rows."""
