WITH ${scores}, ${keywords}, ${archive_people}, ${top_people}
FROM top_people
