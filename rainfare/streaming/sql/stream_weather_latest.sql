FROM live_weather
