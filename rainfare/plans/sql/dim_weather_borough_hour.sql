FROM borough_weather
